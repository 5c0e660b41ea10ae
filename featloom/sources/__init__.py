"""Table readers, validated loaders and writers."""
