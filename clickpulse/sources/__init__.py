"""Reading and writing the tables, the JSON event log and the output topics."""
