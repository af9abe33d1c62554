"""DataFrame operators, one module per stage of the form job."""
