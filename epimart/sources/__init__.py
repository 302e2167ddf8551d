"""Feed readers, raw tables and the table store that publishes them."""
