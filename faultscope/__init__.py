"""faultscope: fault and anomaly detection over large collections of sensor time series.

Every public function takes and returns Spark DataFrames, so detection, period merging and
reporting compose into one lazy plan that Spark optimises and distributes. The unit of analysis
is a key, ``(series_id, signal)``, compared as exact text.
"""

__version__ = "0.1.0"
