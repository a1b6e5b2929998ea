-- uses: standard_qualifying_sheets
SELECT * EXCLUDE (session_type) FROM standard_qualifying_sheets WHERE session_type = 'race'
