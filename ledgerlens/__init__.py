"""ledgerlens: sales analytics and anomaly scoring on Spark DataFrames.

The library turns an order-to-cash feed (orders, order lines, parts, buyers,
nations and regions) into monthly revenue reports, a product-mix report per
buyer country, customer rankings and a scored nation-month anomaly panel with
severity bands, readable reasons and alert digests.

Everything is expressed as DataFrame transformations so that Catalyst can push
filters into the Parquet scan, prune columns and pick join strategies; no
query runs row-at-a-time Python.
"""

__version__ = "0.1.0"
