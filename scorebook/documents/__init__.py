"""The match document format: parsing, validation and flattening."""
