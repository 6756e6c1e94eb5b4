"""Data quality reports for data stewards, covering feed inputs, cleaning results and data loss."""
