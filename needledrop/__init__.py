"""Event-stream analytics and track recommendations for a music service, built on PySpark."""
