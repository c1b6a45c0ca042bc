"""Audience selection and message generation for reminder campaigns."""
