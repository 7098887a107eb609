"""Pack tokenized documents into training sequences, grouping related documents together."""
