"""Jobs that modify stored tables: replication, catch-up, repair, rollback, merge and export."""
