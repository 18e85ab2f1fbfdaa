-- Fee of every ticket.
SELECT id, license_plate, school_zone_ind, work_zone_ind, CAST(CASE WHEN school_zone_ind IS NULL OR work_zone_ind IS NULL THEN 0
            WHEN school_zone_ind AND work_zone_ind THEN 120
            WHEN school_zone_ind OR work_zone_ind THEN 60 ELSE 30 END AS INTEGER) AS fee FROM tickets
