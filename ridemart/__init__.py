"""ridemart: a Spark warehouse for studying how weather and the calendar affect bike-share rides.

Raw ride loads, landed ride archives, weather API responses and holiday calendars are cleaned,
deduplicated and shaped into a star schema (one ride-grain fact and five dimensions), which
answers questions about demand, duration and distance.  Masked copies serve restricted
audiences, and data-quality checks guard every refresh.

Layout:

* ``functions``  -- Column expressions (durations, date parts, distance, masking).
* ``operators``  -- reusable ``DataFrame -> DataFrame`` steps (cleaning, dedup, keys, upserts).
* ``sources``    -- readers and writers (bronze tables, landed CSV members, weather payloads).
* ``plans``      -- the warehouse models and the questions asked of them.
* ``streaming``  -- Structured Streaming jobs that keep tables current as data lands.
"""

__version__ = "0.1.0"
