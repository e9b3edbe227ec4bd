"""DataFrame-to-DataFrame transformations. They write only temporary scratch data."""
