"""Sources: the paged service-request API, landed raw files, tables and external databases."""
