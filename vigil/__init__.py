"""vigil: rule-based card transaction monitoring on Spark.

Each transaction is matched to the rule in force for its card type, the
amounts of the same (account, card type) in a trailing event-time window are
aggregated (sum, mean or maximum), and an alert is raised when the aggregate
reaches the rule's limit.  The same semantics run as batch replays over stored
logs and as a Structured Streaming job over topic records.
"""

__version__ = "0.1.0"
