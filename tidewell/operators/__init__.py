"""DataFrame -> DataFrame transformations: conforming, cleaning, upserts, clustering, marts, ordering."""
