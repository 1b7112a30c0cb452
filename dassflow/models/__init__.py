"""Short-form models: inputs, seeded split, country index, forests."""
