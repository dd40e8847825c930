"""tidewater: a Spark-native sales warehouse and listening-log analytics library.

The library turns messy daily drops of customers, products, orders, payments and
site events into a cleaned staging layer and an insert-only star schema, logs
data-quality findings, and answers sales reports.  It also reports on a music
listening log, resolves linked identities with a distributed connected-components
job, matches look-alike names, and forecasts many monthly series at once.

Every operator is a plain DataFrame transformation planned by Catalyst; Python
runs only inside Arrow-batched tasks where built-in expressions cannot express the
work (workbook decoding and per-series Holt-Winters fits).
"""

__version__ = "0.1.0"
