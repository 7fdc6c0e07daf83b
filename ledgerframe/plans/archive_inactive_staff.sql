SELECT * FROM staff WHERE status = 'Inactive'
