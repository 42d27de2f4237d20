"""DataFrame-to-DataFrame reports over the parsed log P and enriched log E.

Modules: ``enrich`` (trimming and derived columns), ``daily`` (daily series,
headline metrics), ``nights`` (nightly means, naps, best and worst nights),
``timeline`` (midnight and hourly cuts), ``growth`` (measurements),
``intervals`` (episodes, wake windows, gaps, overlaps), ``quality`` (data
quality), ``population`` (cross-subject reports), ``forecast`` (night
forecasts and schedule clusters) and ``sequence`` (skew-safe ordered
neighbours).
"""
