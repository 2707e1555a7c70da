"""DataFrame transformations that build the warehouse tables, and the reusable operators they rely on."""
