"""tallyhop: API request-log analytics on Spark.

Decodes enveloped JSON request logs into typed rows, counts requests per API
action over sliding event-time windows, ranks the busiest actions per window
and delivers results to the console, a search index or a key-value hash.
The same DataFrame functions run on batch tables and Structured Streaming.
"""

from tallyhop.settings import JobSettings

__all__ = ["JobSettings"]
