"""User response models. Predictive models are trained only on events before a given cutoff time."""
