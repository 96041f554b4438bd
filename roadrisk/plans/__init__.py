"""Jobs and reports.  Each public function takes ``(spark, data_dir)``, reads
the stored tables of that folder and returns a DataFrame."""
