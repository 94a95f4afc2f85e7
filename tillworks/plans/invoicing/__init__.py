"""Invoices with their VAT, and the production batch on each line."""
