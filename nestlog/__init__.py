"""nestlog: Spark jobs for infant activity logs (sleep, feeding, growth).

Exported tracking-app logs arrive as lines of CSV exports. The jobs parse and
validate them (``nestlog.sources``), trim and enrich every line
(``nestlog.operators.enrich``), and compute daily series, headline metrics,
best and worst nights, timelines, growth series and data-quality reports
(``nestlog.operators``) for any number of subjects at once. ``nestlog.plans``
holds the end-to-end jobs that write result tables, and ``nestlog.streaming``
the continuous versions.
"""
