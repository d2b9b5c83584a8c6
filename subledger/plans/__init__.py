"""Jobs over a source folder: queries, mart builds and table publishing."""
