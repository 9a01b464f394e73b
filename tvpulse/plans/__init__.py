"""Jobs over a data folder of ``<table>.parquet`` files: one function per job, plus reference SQL."""
