"""End-to-end jobs over a folder of tables, and the table writes they perform."""
