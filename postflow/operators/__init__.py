"""DataFrame operators over the post stream: parsing, filters, windows and reports."""
