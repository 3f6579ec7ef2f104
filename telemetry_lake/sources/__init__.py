"""Where data comes from: message frames (a topic or files of frames), landed feed
tables and the lake layout."""
