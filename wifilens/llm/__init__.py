"""Preparation of training text: language, duplicates, leaks, secrets, personal data, pages, chats and packing."""
