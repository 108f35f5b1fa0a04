"""Jobs over the shop's tables. Each public function takes a session and the folder holding the
tables (one Parquet data set per table) and returns a lazy DataFrame; jobs that write tables
write below the session's shared folder (`sources.storage`)."""
