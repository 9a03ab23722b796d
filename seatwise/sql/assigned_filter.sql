SELECT * FROM licenses WHERE license_assignment_state = 'ASSIGNED'
