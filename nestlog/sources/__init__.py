"""Reading, validating and storing activity logs.

``exports`` parses delivered export lines into the parsed log, ``csv_exports``
reads folders of CSV exports by header name, and ``store`` keeps versioned
Parquet tables that readers only ever see whole.
"""
