"""Jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of input Parquet tables (``register_docs``,
``lending_cells``, ``okato_lines``, ``rate_replies``, ``site_pages``).  Jobs
that load tables also write them to the store (see ``regiolab.sources.store``).
"""
