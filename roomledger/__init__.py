"""roomledger: hotel operations jobs expressed as Spark DataFrame plans.

The package loads raw hotel extracts against declared schemas, validates them
against the schema's rules, bills guests in exact decimals, runs set-based
purges and repricing, audits service price changes (batch and streaming),
encrypts sensitive columns with AES-256 and takes verified table snapshots.

Layout:

* ``sources``    declared schemas, table readers, snapshots
* ``functions``  column expressions (text folding, rules, money, crypto)
* ``operators``  generic DataFrame operators (validation, ids, quarantine)
* ``plans``      the hotel jobs composed from the operators
* ``streaming``  Structured Streaming jobs over the service update feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
