"""The utility's spend: supplier invoices from the ERP system and contractor work orders."""
