"""shoplens: Spark-native analytics for online-shop clickstream events.

Batch reports, data profiling and windowed stream aggregates over product
view, cart and purchase events, written as DataFrame operators so Catalyst
plans every job and the same expressions serve batch and streaming input.
"""

__version__ = "0.1.0"
