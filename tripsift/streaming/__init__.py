"""The cleaning rules as Structured Streaming queries over arriving trip files."""
