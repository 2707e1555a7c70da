SELECT DateKey AS TempoKey, FullDateAlternateKey::VARCHAR AS Data, DayNumberOfMonth AS DiaMes,
    EnglishDayNameOfWeek AS NomeDia, WeekNumberOfYear AS Semana, EnglishMonthName AS NomeMes, MonthNumberOfYear AS Mes,
    CalendarQuarter AS Trimestre, CalendarSemester AS Semestre, CalendarYear AS Ano, AnoMes, AnoTrimestre, Flag_Q4
FROM calendar
