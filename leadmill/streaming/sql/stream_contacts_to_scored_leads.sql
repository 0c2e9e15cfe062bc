WITH contacts AS (SELECT * FROM emailed_contacts) SELECT * FROM ({{scored_contact_details}})
