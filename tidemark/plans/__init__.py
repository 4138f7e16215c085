"""Plan what to load and how, using catalog joins to cover all sources and tables at once."""
