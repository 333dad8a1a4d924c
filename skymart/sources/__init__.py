"""Reading landed files and tables, and writing stored tables, text exports and reject folders."""
