"""Readers and writers: warehouse tables, delimited and semi-structured files, archives, databases and logs."""
