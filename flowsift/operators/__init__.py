"""DataFrame transformations that return a new DataFrame and write no output."""
