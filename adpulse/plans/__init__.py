"""Jobs over a folder of the exchange's Parquet tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir``, runs the job (including any writes the job owns) and
returns its result as a DataFrame.
"""
