"""Load the feed of conformed regional records, which insert and update facts."""
