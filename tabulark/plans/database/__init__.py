"""Jobs that read from and write to database tables over JDBC."""
