"""Writers: warehouse tables, report partitions, quarantine, JSON messages, JDBC."""
