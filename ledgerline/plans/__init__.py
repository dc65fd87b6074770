"""Plans that wire operators into the warehouse's layers and named jobs."""
