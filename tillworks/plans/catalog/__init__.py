"""The product catalog and the keyword rules that classify SKUs by product type."""
