"""Sources: REST fetch on executors, landed text files, JDBC queries and catalogs."""
