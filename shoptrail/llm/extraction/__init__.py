"""Main text extraction from web pages using per-site style trees; see `style_tree`."""
