"""Reports on the stored posts, comments, accounts and leaderboards."""
