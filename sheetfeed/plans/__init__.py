"""Feed specs and the Spark expressions built from them."""
