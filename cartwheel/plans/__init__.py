"""Jobs: read a data folder, run an operator, return or write the result."""
