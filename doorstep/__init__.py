"""Train, publish and monitor models of per-item delivery service time on Spark."""
