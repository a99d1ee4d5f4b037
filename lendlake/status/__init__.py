"""Status reporting: stock, flows, age and history."""
