"""Composable DataFrame transformations, from raw deliveries to validated feature rows."""
