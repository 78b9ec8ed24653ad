"""Named jobs and queries over a folder of input tables.

Each public function takes ``(spark, base_dir, ...)``, reads what it needs from
``base_dir`` with declared schemas, and returns a DataFrame. Jobs that produce a table
write it under the session's shared folder (or ``out_dir``) and return the written table.
"""
