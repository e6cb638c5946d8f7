"""Sources and sinks: UTF-16 CSV files, stored tables and JDBC databases."""
