"""DataFrame-to-DataFrame operators over posts, timelines and follower edges."""
