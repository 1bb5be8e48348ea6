"""Reading topics, tables and the machine catalogue; writing and upserting tables."""
