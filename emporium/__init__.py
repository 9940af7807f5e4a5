"""Commerce analytics on Spark: landing, warehouse, marts, retail analytics and measures."""
