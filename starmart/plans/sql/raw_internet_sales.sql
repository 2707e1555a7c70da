SELECT * EXCLUDE (DueDateKey, ShipDateKey, RevisionNumber, LoadedAt) FROM src_internet_sales
